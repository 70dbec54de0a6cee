"""Motion detection settings and their validation."""

from dataclasses import dataclass
from enum import StrEnum

VIEW_WIDTH = 640
VIEW_HEIGHT = 480
BLUR_SIZE = 21
MIN_AREA = 2000
WARMUP_FRAMES = 4

_MAX_HISTORY_MULTIPLE = 8


class Background(StrEnum):
    """The type of background model maintained for each camera."""

    STRIDED = "strided"
    RENEWING = "renewing"


@dataclass(frozen=True)
class DetectionSettings:
    """Motion detection settings.

    Attributes:
        width: Working width that every frame is resized to.
        height: Working height.
        blur_size: Gaussian blur kernel size. Must be odd; 1 disables blurring.
        min_area: Minimum contour area that counts as motion, in pixels at the working resolution.
        background: Background model. ``STRIDED`` absorbs a stationary object within four frames;
            ``RENEWING`` absorbs it gradually, over up to a few hundred.
        strides: Sampling interval, in frames, of each history buffer in the strided model.
        suppress_warmup: Whether to zero the masks of a camera's first four frames, in which no
            pixel can be classified as background yet.
    """

    width: int = VIEW_WIDTH
    height: int = VIEW_HEIGHT
    blur_size: int = BLUR_SIZE
    min_area: float = MIN_AREA
    background: Background = Background.STRIDED
    strides: tuple[int, ...] = (1, 8, 64)
    suppress_warmup: bool = True

    def __post_init__(self) -> None:
        validate_size(self.width, self.height)
        validate_blur_size(self.blur_size)
        if self.min_area < 0:
            raise ValueError(f"min_area must not be negative, got {self.min_area}")
        if not 1 <= len(self.strides) <= _MAX_HISTORY_MULTIPLE or min(self.strides) < 1:
            raise ValueError(
                f"need 1 to {_MAX_HISTORY_MULTIPLE} positive strides, got {self.strides}"
            )

    @property
    def pixel_count(self) -> int:
        """The number of pixels in an image at the working resolution."""
        return self.width * self.height

    def is_blanked(self, position: int) -> bool:
        """Return whether the mask of a camera's frame at ``position`` is zeroed for warm-up."""
        return self.suppress_warmup and position < WARMUP_FRAMES


def validate_size(width: int, height: int) -> None:
    """Raise ``ValueError`` unless both image dimensions are positive."""
    if width < 1 or height < 1:
        raise ValueError(f"width and height must be positive, got {width}x{height}")


def validate_blur_size(size: int) -> None:
    """Raise ``ValueError`` unless the blur kernel size is positive and odd."""
    if size < 1 or size % 2 == 0:
        raise ValueError(f"blur size must be a positive odd number, got {size}")


DEFAULT_SETTINGS = DetectionSettings()
